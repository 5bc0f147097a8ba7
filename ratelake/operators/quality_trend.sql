-- uses: quality_report
-- Per base and calendar month: days reported, days with missing codes, and summed counts.
SELECT base_currency, CAST(date_trunc('month', fetch_date) AS DATE) AS month_start,
       count(*) AS report_days,
       count(*) FILTER (WHERE len(missing_currencies) > 0) AS days_with_missing,
       CAST(sum(len(missing_currencies)) AS BIGINT) AS missing_codes,
       CAST(sum(invalid_filtered_count) AS BIGINT) AS filtered_invalid,
       CAST(sum(rows_in_silver) AS BIGINT) AS silver_rows
FROM quality_report
GROUP BY base_currency, date_trunc('month', fetch_date)
