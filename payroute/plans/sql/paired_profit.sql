SELECT purchase_group, policy.profit AS policy_profit, logged.profit AS logged_profit, policy.profit - logged.profit AS diff
FROM policy_outcomes AS policy JOIN logged_outcomes AS logged USING (purchase_group) WHERE logged.profit IS NOT NULL
