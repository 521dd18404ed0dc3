-- Changes of the venue table from each saved response to the next.
WITH recs AS (
    SELECT timezone('UTC', fetched_at) AS fetched_at, i::INT AS position,
        json_extract(response, '$.results[' || i || ']') AS rec
    FROM (SELECT fetched_at, response,
                 unnest(range(json_array_length(response, '$.results')::BIGINT)) AS i
          FROM exchange_feed)
),
flat AS (
    SELECT fetched_at, position, json_extract(rec, '$.id')::INT AS id,
        json_extract_string(rec, '$.acronym') AS acronym,
        json_extract_string(rec, '$.asset_class') AS asset_class,
        json_extract_string(rec, '$.locale') AS locale,
        json_extract_string(rec, '$.mic') AS mic,
        json_extract_string(rec, '$.name') AS name,
        json_extract_string(rec, '$.operating_mic') AS operating_mic,
        json_extract_string(rec, '$.participant_id') AS participant_id,
        json_extract_string(rec, '$.type') AS type,
        json_extract_string(rec, '$.url') AS url
    FROM recs
),
venues AS (
    SELECT fetched_at, id,
        coalesce(arg_max_null(acronym, position), '') AS acronym,
        coalesce(arg_max_null(asset_class, position), '') AS asset_class,
        coalesce(arg_max_null(locale, position), '') AS locale,
        coalesce(arg_max_null(mic, position), '') AS mic,
        coalesce(arg_max_null(name, position), '') AS name,
        coalesce(arg_max_null(operating_mic, position), '') AS operating_mic,
        coalesce(arg_max_null(participant_id, position), '') AS participant_id,
        coalesce(arg_max_null(type, position), '') AS type,
        coalesce(arg_max_null(url, position), '') AS url
    FROM flat
    GROUP BY fetched_at, id
),
pairs AS (
    SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_fetched_at
    FROM (SELECT DISTINCT fetched_at FROM venues)
),
n AS (SELECT p.fetched_at, p.previous_fetched_at, v.* EXCLUDE (fetched_at) FROM pairs p JOIN venues v ON v.fetched_at = p.fetched_at WHERE p.previous_fetched_at IS NOT NULL),
o AS (SELECT p.fetched_at, p.previous_fetched_at, v.* EXCLUDE (fetched_at) FROM pairs p JOIN venues v ON v.fetched_at = p.previous_fetched_at),
both_sides AS (
    SELECT coalesce(n.fetched_at, o.fetched_at) AS fetched_at,
        coalesce(n.previous_fetched_at, o.previous_fetched_at) AS previous_fetched_at,
        coalesce(n.id, o.id) AS id, n.id AS n_id, o.id AS o_id,
        n.acronym AS n_acronym, o.acronym AS o_acronym, n.asset_class AS n_asset_class, o.asset_class AS o_asset_class, n.locale AS n_locale, o.locale AS o_locale, n.mic AS n_mic, o.mic AS o_mic, n.name AS n_name, o.name AS o_name, n.operating_mic AS n_operating_mic, o.operating_mic AS o_operating_mic, n.participant_id AS n_participant_id, o.participant_id AS o_participant_id, n.type AS n_type, o.type AS o_type, n.url AS n_url, o.url AS o_url
    FROM n FULL OUTER JOIN o
      ON n.fetched_at = o.fetched_at AND n.id = o.id
)
SELECT fetched_at, previous_fetched_at, id, 'id' AS field,
    CASE WHEN o_id IS NULL THEN NULL ELSE id::VARCHAR END AS old_value,
    CASE WHEN n_id IS NULL THEN NULL ELSE id::VARCHAR END AS new_value
FROM both_sides WHERE o_id IS NULL OR n_id IS NULL
UNION ALL SELECT fetched_at, previous_fetched_at, id, 'acronym' AS field, o_acronym AS old_value, n_acronym AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_acronym IS DISTINCT FROM n_acronym
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'asset_class' AS field, o_asset_class AS old_value, n_asset_class AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_asset_class IS DISTINCT FROM n_asset_class
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'locale' AS field, o_locale AS old_value, n_locale AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_locale IS DISTINCT FROM n_locale
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'mic' AS field, o_mic AS old_value, n_mic AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_mic IS DISTINCT FROM n_mic
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'name' AS field, o_name AS old_value, n_name AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_name IS DISTINCT FROM n_name
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'operating_mic' AS field, o_operating_mic AS old_value, n_operating_mic AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_operating_mic IS DISTINCT FROM n_operating_mic
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'participant_id' AS field, o_participant_id AS old_value, n_participant_id AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_participant_id IS DISTINCT FROM n_participant_id
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'type' AS field, o_type AS old_value, n_type AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_type IS DISTINCT FROM n_type
    UNION ALL SELECT fetched_at, previous_fetched_at, id, 'url' AS field, o_url AS old_value, n_url AS new_value FROM both_sides WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_url IS DISTINCT FROM n_url
