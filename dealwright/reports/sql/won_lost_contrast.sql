-- with: measured_deals
SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, metric))::INT AS strength_rank
FROM (
    SELECT metric, count(value) FILTER (won) AS won_deals, count(value) FILTER (NOT won) AS lost_deals,
           avg(value) FILTER (won) AS won_mean, avg(value) FILTER (NOT won) AS lost_mean,
           won_mean - lost_mean AS difference, nullif(corr(value, won::INT), 'NaN') AS correlation
    FROM (
        SELECT stage_semantic_id = 'S' AS won,
               unnest(['total_activities', 'meetings_count', 'calls_count', 'tasks_count', 'emails_count',
                       'messages_count', 'touches_count', 'total_call_duration', 'days_to_close', 'opportunity'])
                   AS metric,
               unnest([total_activities, meetings_count, calls_count, tasks_count, emails_count, messages_count,
                       touches_count, total_call_duration, days_to_close, opportunity::DOUBLE]) AS value
        FROM measured_deals WHERE stage_semantic_id IN ('S', 'F')
    )
    GROUP BY metric
)
