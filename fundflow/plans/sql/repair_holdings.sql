SELECT client_id, quarter_date, month_date, product_id, holdings,
    CASE
        WHEN holdings IS NULL THEN 'unrepaired'
        WHEN versioned_holdings IS NULL THEN 'carried_forward'
        ELSE 'previous_version' END AS repair_rule
FROM holdings_variants
WHERE variant = 'as_sent' AND is_holdings_backfilled
