-- with: landed_records
SELECT deal_id, row_number() OVER versions AS version_no, state.*, valid_from,
       lead(valid_from) OVER versions AS valid_to, lead(seq) OVER versions IS NULL AS is_current
FROM (
    SELECT deal_id, seq, valid_from,
           struct_pack(stage_id, stage_semantic_id, opportunity, currency_id, assigned_by_id, closedate) AS state
    FROM (
        SELECT id AS deal_id, 0 AS seq, NULL::TIMESTAMP AS valid_from,
               stage_id, stage_semantic_id, opportunity, currency_id, assigned_by_id, closedate
        FROM deals
        UNION ALL
        SELECT id, seq, fetched_at, f['STAGE_ID'].as_text, f['STAGE_SEMANTIC_ID'].as_text, f['OPPORTUNITY'].as_amount,
               coalesce(f['CURRENCY_ID'].as_text, 'RUB'), f['ASSIGNED_BY_ID'].as_parent, f['CLOSEDATE'].as_time
        FROM landed_records WHERE entity = 'deals' AND id IS NOT NULL
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY deal_id ORDER BY seq)
)
WINDOW versions AS (PARTITION BY deal_id ORDER BY seq)
