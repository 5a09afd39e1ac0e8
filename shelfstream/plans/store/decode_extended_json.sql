WITH wrappers AS (
    SELECT object_id, pointer AS json_path, json_keys(value)[1] AS kind
    FROM typed_nodes
    WHERE pointer <> '' AND len(json_keys(value)) = 1 AND kind IN ('$oid', '$date', '$numberLong', '$numberDecimal')
),
contents AS (
    SELECT w.*, as_string, as_instant,
        CASE
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN value::VARCHAR
            WHEN json_keys(value) = ['$numberLong'] AND json_type(value, '/$numberLong') = 'VARCHAR'
                THEN regexp_extract(value ->> '/$numberLong', '^[+-]?\d+$')
        END AS millis
    FROM wrappers AS w JOIN typed_nodes AS n ON n.object_id = w.object_id AND pointer = json_path || '/' || kind
    WHERE NOT EXISTS (
        FROM wrappers AS above WHERE above.object_id = w.object_id AND starts_with(w.json_path, above.json_path || '/')
    )
),
decoded AS (
    SELECT object_id, json_path, kind,
        CASE WHEN kind = '$oid' AND regexp_full_match(as_string, '[0-9a-fA-F]{24}')
            THEN lower(as_string) END AS oid_value,
        CASE WHEN kind = '$numberLong' AND regexp_full_match(as_string, '[+-]?\d+')
            THEN try_cast(as_string AS BIGINT) END AS long_value,
        CASE WHEN kind = '$numberDecimal' AND regexp_full_match(as_string, '[+-]?\d{1,20}(\.\d{1,6})?')
            THEN as_string::DECIMAL(26, 6) END AS decimal_value,
        CASE
            WHEN kind <> '$date' THEN NULL
            WHEN as_string IS NOT NULL THEN as_instant
            WHEN try_cast(millis AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamptz(millis::BIGINT * 1000)
        END AS time_value
    FROM contents
)
SELECT ns, doc_id, json_path, kind,
    oid_value IS NOT NULL OR long_value IS NOT NULL OR decimal_value IS NOT NULL OR time_value IS NOT NULL AS is_valid,
    oid_value, long_value, decimal_value, time_value
FROM later_documents JOIN objects ON text = body JOIN decoded USING (object_id)
