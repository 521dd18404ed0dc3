-- Venue attributes of each valid trade from the latest venue table; '' when unknown.
WITH valid AS (
    SELECT * FROM trades
    WHERE tape BETWEEN 1 AND 3
      AND (exchange BETWEEN 1 AND 21 OR exchange = 62)
      AND (trf IS NULL OR trf BETWEEN 1 AND 21 OR trf = 62)
      AND size BETWEEN 0 AND 4294967295
      AND correction BETWEEN 0 AND 255
      AND conditions IS NOT NULL
      AND len(list_filter(conditions, lambda c: c IS NULL OR c < 0 OR c > 255)) = 0
      AND isfinite(price)
),
recs AS (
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
latest AS (SELECT * FROM venues WHERE fetched_at = (SELECT max(fetched_at) FROM venues))
SELECT t.ticker, t.time_ns, t.sequence_number, t.exchange,
    coalesce(l.acronym, '') AS venue_acronym,
    coalesce(l.asset_class, '') AS venue_asset_class,
    coalesce(l.locale, '') AS venue_locale,
    coalesce(l.mic, '') AS venue_mic,
    coalesce(l.name, '') AS venue_name,
    coalesce(l.operating_mic, '') AS venue_operating_mic,
    coalesce(l.participant_id, '') AS venue_participant_id,
    coalesce(l.type, '') AS venue_type,
    coalesce(l.url, '') AS venue_url
FROM valid t LEFT JOIN latest l ON t.exchange = l.id
