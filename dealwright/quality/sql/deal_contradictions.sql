WITH checks AS (
    SELECT d.id, assigned_by_id,
           stage_id NOT IN (SELECT id FROM deal_stages) AND stage_id IS NOT NULL AS unknown_stage,
           d.category_id != s.category_id AS stage_of_other_funnel,
           coalesce(stage_semantic_id, '') NOT IN ('P', 'S', 'F') AS no_valid_outcome,
           s.id IS NOT NULL AND CASE stage_semantic_id
               WHEN 'P' THEN semantics IN ('S', 'F')
               WHEN 'S' THEN semantics IS DISTINCT FROM 'S'
               WHEN 'F' THEN semantics IS DISTINCT FROM 'F'
           END AS outcome_differs_from_stage,
           NOT no_valid_outcome AND closed = (stage_semantic_id = 'P') AS closed_flag_differs,
           stage_semantic_id IN ('S', 'F') AND closedate IS NULL AS no_close_date,
           closedate < date_create AS closed_before_created
    FROM deals d LEFT JOIN deal_stages s ON s.id = d.stage_id
)
SELECT id, assigned_by_id, problem
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (id, assigned_by_id)) INTO NAME problem VALUE found)
WHERE found
