WITH RECURSIVE operators AS (
    SELECT operator_num, max(report_year) AS last_year FROM $main_operators GROUP BY ALL
), heirs AS (
    SELECT operator_num, to_operator AS heir
    FROM operators
    JOIN $operator_transfers ON from_operator = operator_num AND report_year > last_year
    GROUP BY operator_num, to_operator
    QUALIFY row_number() OVER (PARTITION BY operator_num ORDER BY count(*) DESC, to_operator) = 1
), walk AS (
    SELECT operator_num, operator_num AS reached, 0 AS hops FROM operators
    UNION ALL
    SELECT walk.operator_num, heir, hops + 1 FROM walk JOIN heirs ON heirs.operator_num = reached
)
SELECT operator_num, last_year, heir, arg_max(reached, hops) AS final_operator, max(hops) AS hops
FROM operators
JOIN walk USING (operator_num)
LEFT JOIN heirs USING (operator_num)
GROUP BY ALL
