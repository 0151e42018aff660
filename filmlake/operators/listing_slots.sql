-- Reference SQL (DuckDB) for listing_slots: one typed row per record on kept pages.
-- uses: judged_pages
WITH kept AS (
  SELECT list_id, page, body FROM judged_pages WHERE kept
), elems AS (
  SELECT list_id, page,
         unnest(json_extract(body, '$.results[*]')) AS e,
         unnest(generate_series(1, json_array_length(body, '$.results')::BIGINT)) AS position
  FROM kept
)
SELECT list_id, page, position::INTEGER AS position,
       CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN (e ->> '$.id')::BIGINT END AS id,
       CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN e ->> '$.title' END AS title,
       CASE WHEN json_type(e, '$.original_language') = 'VARCHAR' THEN e ->> '$.original_language' END AS original_language,
       CASE WHEN json_type(e, '$.overview') = 'VARCHAR' THEN e ->> '$.overview' END AS overview,
       CASE WHEN json_type(e, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.popularity')::DOUBLE END AS popularity,
       CASE WHEN json_type(e, '$.vote_average') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> '$.vote_average')::DOUBLE END AS vote_average,
       CASE WHEN json_type(e, '$.vote_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.vote_count' AS INTEGER) END AS vote_count,
       CASE WHEN json_type(e, '$.release_date') = 'VARCHAR' THEN e ->> '$.release_date' END AS release_date,
       CASE WHEN json_type(e, '$.genre_ids') = 'ARRAY' THEN
            list_transform(list_filter(json_extract(e, '$.genre_ids[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')),
                           lambda x: TRY_CAST(x::VARCHAR AS INTEGER)) END AS genre_ids
FROM elems
WHERE json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
