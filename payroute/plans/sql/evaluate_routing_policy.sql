WITH measured AS (
  SELECT unnest(['n_sessions', 'success_rate', 'avg_attempts', 'avg_cost', 'avg_profit', 'total_profit', 'monthly_profit']) AS metric,
         unnest([count(*), avg(l.success::INT), avg(l.n_attempts), avg(l.total_cost), avg(l.profit),
                 coalesce(sum(l.profit), 0), coalesce(sum(l.profit), 0) / 2]) AS logged,
         unnest([count(*), avg(p.success::INT), avg(p.n_attempts), avg(p.total_cost), avg(p.profit),
                 coalesce(sum(p.profit), 0), coalesce(sum(p.profit), 0) / 2]) AS policy
  FROM policy_outcomes AS p JOIN logged_outcomes AS l USING (purchase_group) WHERE l.profit IS NOT NULL
)
SELECT *, policy - logged AS diff FROM measured
