SELECT psp,
       avg(success) FILTER (secured_3d = 0) AS rate_unsecured, avg(success) FILTER (secured_3d = 1) AS rate_secured,
       avg(success) FILTER (card = 'Diners') AS rate_diners, avg(success) FILTER (card = 'Master') AS rate_master,
       avg(success) FILTER (card = 'Visa') AS rate_visa, avg(success) FILTER (country = 'Austria') AS rate_austria,
       avg(success) FILTER (country = 'Germany') AS rate_germany,
       avg(success) FILTER (country = 'Switzerland') AS rate_switzerland
FROM valid_attempts GROUP BY psp
