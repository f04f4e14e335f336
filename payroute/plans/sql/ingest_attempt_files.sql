WITH split AS (
  SELECT file_name, line, string_split(line, ';') AS f
  FROM attempt_lines WHERE replace(line, ' ', '') <> '' AND NOT starts_with(line, ';tmsp;')
), checked AS (
  SELECT *, CASE
    WHEN len(f) <> 8 THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'tx_id'
    WHEN f[2] <> '' AND strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[2] THEN 'tmsp'
    WHEN NOT regexp_full_match(f[4], '(-?[0-9]{1,10}(,[0-9]{1,2})?)?') THEN 'amount'
    WHEN f[5] NOT IN ('', '0', '1') THEN 'success'
    WHEN f[7] NOT IN ('', '0', '1') THEN 'secured_3d'
    ELSE 'ok' END AS status
  FROM split
), kept AS (
  SELECT file_name, status, line, CASE WHEN status = 'ok' THEN f END AS f FROM checked
)
SELECT file_name, status, f[1]::BIGINT AS tx_id, nullif(f[2], '')::TIMESTAMP AS tmsp, nullif(f[3], '') AS country,
       replace(nullif(f[4], ''), ',', '.')::DECIMAL(12, 2) AS amount, nullif(f[5], '')::INT AS success,
       nullif(f[6], '') AS psp, nullif(f[7], '')::INT AS secured_3d, nullif(f[8], '') AS card,
       CASE WHEN status <> 'ok' THEN line END AS raw_line
FROM kept
