SELECT client_id, quarter_date, c.* EXCLUDE (received_at)
FROM read_cells c JOIN report_catalog USING (sheet, received_at)
