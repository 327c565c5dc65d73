WITH arrivals AS (
    SELECT client_id, quarter_date, min(received_at) AS arrival, count(*) AS n_deliveries,
        year(quarter_date) * 4 + quarter(quarter_date) AS quarter_no
    FROM stamp_report
    GROUP BY client_id, quarter_date
), ordered AS (
    SELECT *, EXISTS (
        SELECT 1 FROM arrivals later
        WHERE later.client_id = a.client_id
            AND later.quarter_date > a.quarter_date AND later.arrival < a.arrival
    ) AS is_out_of_order
    FROM arrivals a
), gaps AS (
    SELECT client_id, avg((holdings = 0)::INT) AS gap_share FROM complete_report_months GROUP BY ALL
)
SELECT client_id, count(*) AS n_reports, count(*) FILTER (n_deliveries > 1) AS n_resent,
    max(quarter_no) - min(quarter_no) + 1 - count(DISTINCT quarter_no) AS n_skipped_quarters,
    median(arrival::DATE - quarter_date) AS median_delay_days,
    count(*) FILTER (is_out_of_order) AS n_out_of_order, gap_share
FROM ordered LEFT JOIN gaps USING (client_id)
GROUP BY ALL
