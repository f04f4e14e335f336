WITH pairs AS (
  SELECT unnest(range(196)) AS cell, cell // 14 + 1 AS i, cell % 14 + 1 AS j,
         ['success', 'amount', 'secured_3d', 'hour', 'is_afternoon', 'day_of_week', 'is_weekend', 'day_of_month',
          'is_visa', 'is_master', 'is_diners', 'in_germany', 'in_austria', 'in_switzerland'] AS names
), observed AS (
  SELECT unnest(range(196)) AS cell,
         [success, amount::DOUBLE, secured_3d, hour, is_afternoon, day_of_week, is_weekend, day_of_month,
          is_visa, is_master, is_diners, in_germany, in_austria, in_switzerland] AS x
  FROM build_feature_table
)
SELECT names[i] AS column_a, names[j] AS column_b,
       if(min(x[i]) < max(x[i]) AND min(x[j]) < max(x[j]), corr(x[i], x[j]), NULL) AS r
FROM pairs LEFT JOIN observed USING (cell) GROUP BY ALL
