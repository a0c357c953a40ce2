SELECT id, keyword, outcome,
    CASE WHEN octet_length(bytes) % 8 = 0 THEN len(numbers)::INT END AS dimension,
    CASE WHEN outcome = 'ok' THEN numbers END AS features
FROM (
    SELECT *,
        CASE
            WHEN features IS NULL THEN 'missing'
            WHEN bytes IS NULL THEN 'not_base64'
            WHEN octet_length(bytes) % 8 <> 0 THEN 'ragged'
            WHEN len(numbers) <> 144 THEN 'wrong_dimension'
            WHEN NOT list_bool_and([isfinite(x) FOR x IN numbers]) THEN 'not_finite'
            WHEN keyword IS NULL THEN 'no_keyword'
            ELSE 'ok'
        END AS outcome
    FROM image_values
)
