-- Every venue record of every saved reference response.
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
)
SELECT fetched_at, position, id, acronym, asset_class, locale, mic, name, operating_mic, participant_id, type, url FROM flat
