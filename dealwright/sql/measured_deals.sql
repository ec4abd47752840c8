-- Every deal with its communication metrics.
SELECT d.*, m.*,
       (epoch_us(closedate) - epoch_us(date_create)) // 1000000 AS deal_duration_seconds,
       (deal_duration_seconds // 86400)::INT AS days_to_close,
       (epoch_us(first_call_at) - epoch_us(date_create)) / 1e6 AS first_wait
FROM deals d
JOIN (
    SELECT d.id AS deal_id,
           count(a.id) AS total_activities,
           count(*) FILTER (a.type_id = 2) AS calls_count,
           count(*) FILTER (a.type_id = 2 AND direction = 2) AS calls_incoming,
           count(*) FILTER (a.type_id = 2 AND direction = 1) AS calls_outgoing,
           count(*) FILTER (a.type_id = 4) AS emails_count,
           count(*) FILTER (a.type_id = 4 AND direction = 2) AS emails_incoming,
           count(*) FILTER (a.type_id = 4 AND direction = 1) AS emails_outgoing,
           count(*) FILTER (a.type_id = 1) AS meetings_count,
           count(*) FILTER (a.type_id = 6) AS messages_count,
           count(*) FILTER (a.type_id = 3) AS tasks_count,
           (sum(call_duration) FILTER (a.type_id = 2))::BIGINT AS total_call_duration,
           avg(call_duration) FILTER (a.type_id = 2) AS mean_call,
           round(mean_call)::INT AS avg_call_duration,
           max(call_duration) FILTER (a.type_id = 2) AS max_call_duration,
           count(DISTINCT created::DATE) AS touches_count,
           max(created) AS last_activity_date,
           min(created) FILTER (a.type_id = 2 AND created >= date_create) AS first_call_at
    FROM deals d LEFT JOIN activities a ON a.owner_type_id = 2 AND a.owner_id = d.id
    GROUP BY d.id
) m ON m.deal_id = d.id
