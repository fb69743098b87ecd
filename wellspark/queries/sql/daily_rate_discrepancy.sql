SELECT * EXCLUDE (boe), boe / prod_days AS boed_max_days, boe / summed_days AS boed_summed_days
FROM (
    SELECT
        report_year,
        api_num,
        count(*) AS n_filings,
        max(prod_days) AS prod_days,
        least(sum(greatest(prod_days, 0)), dayofyear(make_date(report_year, 12, 31)))::INT AS summed_days,
        sum(boed) AS boed,
        sum(boe_prod) AS boe
    FROM $formation_rates
    GROUP BY report_year, api_num
)
WHERE api_num IS NOT NULL AND n_filings >= 2 AND prod_days > 0
