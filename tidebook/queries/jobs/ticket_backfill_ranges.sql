WITH ranges AS (
    SELECT range AS range_start, least(range + to_hours(168), TIMESTAMPTZ '2025-06-30 07:00:00+00') AS range_end
    FROM range(TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2025-06-30 07:00:00+00', to_hours(168))
)
SELECT range_start, range_end, count(id) AS row_count, count(DISTINCT id) AS ticket_count,
       max(updated_at) AS high_water_mark
FROM ranges LEFT JOIN support_tickets ON updated_at >= range_start AND updated_at < range_end
GROUP BY ALL
