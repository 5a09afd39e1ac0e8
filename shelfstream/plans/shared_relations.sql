-- Relations over the input tables that the statements beside the queries share.

-- Invalid UTF-8 is cut, as hex digits, into characters and the longest starts of characters.
CREATE TABLE decoded_rows AS (
    SELECT message_id, publish_time, ordering_key, message_data, attributes,
        coalesce(octet_length(message_data), 0) AS byte_count,
        attributes['eventType'] AS attribute_type,
        attributes['source'] AS source,
        coalesce(
            try(decode(message_data)),
            decode(unhex(array_to_string(list_transform(
                regexp_extract_all(
                    hex(message_data),
                    '(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}'
                        || '|(E0[AB].|E[1-9ABCEF][89AB].|ED[89].|C[2-9A-F]|D.)([89AB].)?|..'
                ),
                lambda bytes: CASE WHEN try(decode(unhex(bytes))) IS NULL THEN 'EFBFBD' ELSE bytes END
            ), ''))),
            ''
        ) AS payload
    FROM inbound_messages
);
CREATE TABLE message_rows AS (
    SELECT *,
        coalesce(try(json_type(payload)) = 'OBJECT', false) AS is_object,
        coalesce(try(json_type(payload)) IN ('OBJECT', 'NULL'), regexp_full_match(payload, '[ \t\r\n]*'))
            AS is_deliverable
    FROM decoded_rows
);
CREATE TABLE messages AS (SELECT DISTINCT ON (message_id) * FROM message_rows);
CREATE TABLE changes AS (
    SELECT DISTINCT *, op_type = 'delete' OR full_document IS NOT NULL AS is_effective
    FROM change_log
    WHERE doc_id IS NOT NULL AND op_type IN ('insert', 'update', 'replace', 'delete')
);
CREATE TABLE writes AS (
    SELECT ns, doc_id, NULL::BIGINT AS change_seq, 'stored' AS op_type, inserted_at AS written_at, body
    FROM stored_documents
    UNION ALL
    SELECT ns, doc_id, change_seq, op_type, changed_at, CASE WHEN op_type <> 'delete' THEN full_document END
    FROM changes WHERE is_effective
);
CREATE TABLE replica AS (
    SELECT ns, doc_id, change_seq AS last_change_seq, body
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY ns, doc_id ORDER BY change_seq DESC NULLS LAST) = 1
        AND body IS NOT NULL
);
CREATE TABLE attempts AS (
    SELECT subscription_name, message_id, count(*) AS attempts,
        count(*) FILTER (outcome = 'ack') AS acks,
        min(coalesce(settled_at, delivered_at)) FILTER (outcome = 'ack') AS acked_at,
        max(delivered_at) AS last_delivered_at
    FROM (SELECT DISTINCT * FROM deliveries)
    GROUP BY ALL
);
CREATE TABLE owed AS (
    SELECT subscription_name, messages.*
    FROM subscriptions JOIN messages
        ON publish_time >= start_time AND (event_type IS NULL OR event_type = attribute_type)
);

-- The event layout by JSON Pointer, with list positions and locale keys as *.
CREATE TABLE layout AS (
    SELECT parent || '/' || unnest(string_split(keys, ' ')) AS pattern, kind FROM (VALUES
        ('', 'eventMetadata brand processingContext', 'object'),
        ('/eventMetadata', 'eventId eventType eventVersion sourceSystem initiatedBy environment', 'string'),
        ('/eventMetadata', 'eventTimestamp', 'instant'),
        ('/brand', 'brandId enterpriseBrandCode displayName legalName brandCategory ownershipType status', 'string'),
        ('/brand', 'isExclusive isCustomFitSupported', 'boolean'),
        ('/brand', 'businessPriority', 'int'),
        ('/brand', 'qualityRating', 'double'),
        ('/brand', 'lifecycle fitCapabilities compliance localization digitalAssets operationalAttributes', 'object'),
        ('/brand', 'segments supportedMarkets', 'list'),
        ('/brand/lifecycle', 'introducedDate lastReviewedDate', 'string'),
        ('/brand/lifecycle', 'sunsetPlanned', 'boolean'),
        ('/brand/segments', '*', 'string'),
        ('/brand/supportedMarkets', '*', 'object'),
        ('/brand/supportedMarkets/*', 'country currency channels/*', 'string'),
        ('/brand/supportedMarkets/*', 'channels', 'list'),
        ('/brand/fitCapabilities', 'supportsMadeToMeasure supportsAlterations', 'boolean'),
        ('/brand/fitCapabilities', 'standardFitTypes', 'list'),
        ('/brand/fitCapabilities', 'standardFitTypes/*', 'string'),
        ('/brand/compliance', 'taxCategory countryOfOrigin certifications/*', 'string'),
        ('/brand/compliance', 'certifications', 'list'),
        ('/brand/localization', '*', 'object'),
        ('/brand/localization/*', 'marketingName tagline', 'string'),
        ('/brand/digitalAssets', 'logo brandGallery/*', 'object'),
        ('/brand/digitalAssets', 'brandGallery', 'list'),
        ('/brand/digitalAssets/logo', 'url format', 'string'),
        ('/brand/digitalAssets/brandGallery/*', 'assetType url resolution', 'string'),
        ('/brand/operationalAttributes', 'averageAlterationTimeDays storeCount', 'int'),
        ('/brand/operationalAttributes', 'onlineOnlySkuPercentage', 'double'),
        ('/brand/operationalAttributes', 'madeToOrderEnabled', 'boolean'),
        ('/processingContext', 'traceId correlationId', 'string'),
        ('/processingContext', 'retryCount', 'int'),
        ('/processingContext', 'isReplay', 'boolean')
    ) AS listed(parent, keys, kind)
);

-- The object that a request starts with: its shortest start that is valid JSON.
CREATE TABLE request_objects AS (
    SELECT request_id, received_at, payload,
        CASE WHEN regexp_matches(payload, '^[ \t\r\n]*\{') THEN list_filter(
            list_transform(pieces, lambda piece, n: array_to_string(pieces[:n], '}') || '}')[:-2],
            lambda start: json_valid(start)
        )[1] END AS text
    FROM (SELECT *, string_split(payload, '}') AS pieces FROM publish_requests)
);

-- Every JSON object in the tables, and every value inside one.
CREATE TABLE objects AS (
    SELECT text, row_number() OVER () AS object_id
    FROM (
        SELECT payload AS text FROM messages UNION SELECT text FROM request_objects
        UNION SELECT body FROM stored_documents UNION SELECT body FROM later_documents
        UNION SELECT full_document FROM change_log
    )
    WHERE try(json_type(text)) = 'OBJECT'
);
CREATE TABLE nodes AS (
    WITH RECURSIVE walk(object_id, steps, pointer, pattern, value) AS (
        SELECT object_id, []::VARCHAR[], '', '', text::JSON FROM objects
        UNION ALL
        SELECT object_id, list_append(steps, child.key), pointer || step,
            pattern || CASE WHEN json_type(walk.value) = 'ARRAY' THEN '/*' ELSE step END, child.value
        FROM walk, json_each(walk.value) AS child,
            (SELECT '/' || replace(replace(child.key, '~', '~0'), '/', '~1') AS step)
        WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY')
        QUALIFY row_number() OVER (PARTITION BY object_id, pointer, child.key ORDER BY child.id DESC) = 1
    )
    SELECT * FROM walk
);
CREATE TABLE typed_nodes AS (
    SELECT *,
        regexp_replace(pattern, '^/brand/localization/[^/]*', '/brand/localization/*') AS place,
        CASE json_type(value)
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS json_type,
        CASE WHEN json_type = 'string' THEN value ->> '$' END AS as_string,
        CASE WHEN json_type = 'boolean' THEN value::BOOLEAN END AS as_boolean,
        CASE WHEN json_type = 'number' THEN value::DOUBLE END AS as_double,
        CASE WHEN as_double = trunc(as_double) THEN try_cast(as_double AS INTEGER) END AS as_int,
        CASE
            WHEN regexp_full_match(as_string,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(regexp_replace(as_string, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ))
            WHEN json_type = 'number' THEN floor(try_cast(value::VARCHAR AS DECIMAL(24, 12)) * 1000000)::BIGINT
        END AS micros,
        CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamptz(micros) END
            AS as_instant
    FROM nodes
);

-- The values that the layout reaches through parents of the right type; `kind` is null for unknown keys.
CREATE TABLE placed_nodes AS (
    SELECT typed_nodes.*, kind,
        CASE kind
            WHEN 'list' THEN json_type = 'array' WHEN 'double' THEN json_type = 'number'
            WHEN 'int' THEN as_int IS NOT NULL WHEN 'instant' THEN as_instant IS NOT NULL
            ELSE json_type IS NOT DISTINCT FROM kind
        END AS fits
    FROM typed_nodes LEFT JOIN layout ON layout.pattern = place
    WHERE pointer <> ''
);
CREATE TABLE layout_nodes AS (
    SELECT * FROM placed_nodes AS node
    WHERE NOT EXISTS (
        FROM placed_nodes AS above
        WHERE above.object_id = node.object_id AND NOT above.fits AND starts_with(node.pointer, above.pointer || '/')
    )
);
CREATE TABLE field_maps AS (
    SELECT object_id, map(list(name), list(as_string)) AS s, map(list(name), list(as_boolean)) AS b,
        map(list(name), list(as_int)) AS i, map(list(name), list(as_double)) AS d,
        max(as_instant) FILTER (kind = 'instant') AS event_timestamp
    FROM (SELECT *, steps[-1] AS name FROM layout_nodes WHERE fits AND NOT contains(place, '*'))
    GROUP BY ALL
);
CREATE TABLE fields AS (
    SELECT object_id, text,
        s['eventId'] AS event_id, s['eventType'] AS event_type, s['eventVersion'] AS event_version,
        event_timestamp, s['sourceSystem'] AS source_system, s['initiatedBy'] AS initiated_by,
        s['environment'] AS environment, s['brandId'] AS brand_id,
        s['enterpriseBrandCode'] AS enterprise_brand_code, s['displayName'] AS display_name,
        s['legalName'] AS legal_name, s['brandCategory'] AS brand_category,
        s['ownershipType'] AS ownership_type, s['status'] AS status, b['isExclusive'] AS is_exclusive,
        b['isCustomFitSupported'] AS is_custom_fit_supported, i['businessPriority'] AS business_priority,
        d['qualityRating'] AS quality_rating, s['introducedDate'] AS introduced_date,
        s['lastReviewedDate'] AS last_reviewed_date, b['sunsetPlanned'] AS sunset_planned,
        b['supportsMadeToMeasure'] AS supports_made_to_measure, b['supportsAlterations'] AS supports_alterations,
        s['taxCategory'] AS tax_category, s['countryOfOrigin'] AS country_of_origin, s['url'] AS logo_url,
        s['format'] AS logo_format, i['averageAlterationTimeDays'] AS average_alteration_time_days,
        i['storeCount'] AS store_count, d['onlineOnlySkuPercentage'] AS online_only_sku_percentage,
        b['madeToOrderEnabled'] AS made_to_order_enabled, s['traceId'] AS trace_id,
        s['correlationId'] AS correlation_id, i['retryCount'] AS retry_count, b['isReplay'] AS is_replay
    FROM objects LEFT JOIN field_maps USING (object_id)
);

-- Per object: the id it asks for, and spellings that are the same for values equal as JSON.
CREATE TABLE identities AS (
    SELECT text,
        CASE
            WHEN json_type(text, '/_id/$oid') = 'VARCHAR' THEN text ->> '/_id/$oid'
            ELSE text ->> '/_id'
        END AS supplied_id,
        regexp_replace(json_normalize(text), '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g') AS content
    FROM objects
);

CREATE TABLE topic_events AS (
    SELECT message_id, publish_time, attribute_type, source, fields.*,
        coalesce(event_timestamp, publish_time) AS event_time
    FROM messages JOIN fields ON text = payload
);
CREATE TABLE current_brands AS (
    SELECT * FROM topic_events WHERE brand_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY brand_id ORDER BY event_time DESC, publish_time DESC, message_id DESC) = 1
);
CREATE TABLE markets AS (
    SELECT object_id, steps[3]::INTEGER + 1 AS market_number,
        max(as_string) FILTER (place = '/brand/supportedMarkets/*/country') AS country,
        max(as_string) FILTER (place = '/brand/supportedMarkets/*/currency') AS currency
    FROM layout_nodes WHERE starts_with(place, '/brand/supportedMarkets/*')
    GROUP BY ALL
);
CREATE TABLE channels AS (
    SELECT object_id, steps[3]::INTEGER + 1 AS market_number, steps[5]::INTEGER + 1 AS channel_number,
        as_string AS channel
    FROM layout_nodes WHERE place = '/brand/supportedMarkets/*/channels/*'
);
CREATE TABLE countries AS (SELECT DISTINCT object_id, country FROM markets WHERE country IS NOT NULL);
CREATE TABLE locales AS (
    SELECT object_id, steps[3] AS locale,
        CASE WHEN json_type(value, '/marketingName') = 'VARCHAR' THEN value ->> '/marketingName' END AS marketing_name,
        CASE WHEN json_type(value, '/tagline') = 'VARCHAR' THEN value ->> '/tagline' END AS tagline
    FROM layout_nodes WHERE place = '/brand/localization/*' AND fits
);

-- What ingest makes of each message, starting from the first copy of the collection.
CREATE TABLE ingested AS (
    SELECT message_id, publish_time, supplied_id, payload,
        coalesce(supplied_id, sha256('catalog_db.products/' || message_id)[:24]) AS doc_id,
        CASE
            WHEN NOT is_object THEN 'rejected'
            WHEN supplied_id IS NULL THEN 'stored'
            WHEN supplied_id IN (SELECT doc_id FROM stored_documents WHERE ns = 'catalog_db.products')
                OR row_number() OVER (PARTITION BY supplied_id ORDER BY publish_time, message_id) > 1 THEN 'conflict'
            ELSE 'stored'
        END AS outcome
    FROM messages LEFT JOIN identities ON text = payload
);

-- Objects under the looser conversions of binding.
CREATE TABLE converted_nodes AS (
    SELECT object_id, steps, place, kind, json_type, as_instant, value,
        CASE WHEN json_type NOT IN ('object', 'array') THEN value ->> '$' END AS to_string,
        CASE WHEN regexp_full_match(to_string, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN to_string::DOUBLE END
            AS to_double,
        try_cast(trunc(to_double) AS INTEGER) AS to_int,
        CASE
            WHEN to_string IN ('true', 'false') THEN to_string = 'true'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN to_double <> 0
        END AS to_boolean,
        json_type = 'null' OR CASE kind
            WHEN 'object' THEN fits WHEN 'list' THEN fits WHEN 'string' THEN to_string IS NOT NULL
            ELSE as_string IS NOT DISTINCT FROM '' OR CASE kind
                WHEN 'int' THEN to_int IS NOT NULL WHEN 'double' THEN to_double IS NOT NULL
                WHEN 'boolean' THEN to_boolean IS NOT NULL ELSE as_instant IS NOT NULL
            END
        END AS converts
    FROM layout_nodes
    WHERE kind IS NOT NULL
);
CREATE TABLE bound_objects AS (
    SELECT object_id, text FROM objects
    WHERE object_id NOT IN (SELECT object_id FROM converted_nodes WHERE NOT converts)
);
CREATE TABLE bound_maps AS (
    SELECT object_id, map(list(name), list(to_string)) AS s, map(list(name), list(to_boolean)) AS b,
        map(list(name), list(to_int)) AS i, map(list(name), list(to_double)) AS d,
        map(list(name), list(value)) AS raw, map(list(name), list(0)) AS zero,
        max(as_instant) FILTER (kind = 'instant') AS event_timestamp
    FROM (SELECT *, steps[-1] AS name FROM converted_nodes WHERE json_type <> 'null' AND NOT contains(place, '*'))
    GROUP BY ALL
);
CREATE TABLE bound_requests AS (
    SELECT request_id, received_at, payload, object_id IS NOT NULL AS is_bound,
        s['eventId'] AS event_id, s['eventType'] AS event_type, event_timestamp, s['brandId'] AS brand_id,
        s['displayName'] AS display_name, s['legalName'] AS legal_name,
        coalesce(b['isExclusive'], zero['brand'] <> 0) AS is_exclusive,
        coalesce(b['isCustomFitSupported'], zero['brand'] <> 0) AS is_custom_fit_supported,
        coalesce(i['businessPriority'], zero['brand']) AS business_priority,
        coalesce(d['qualityRating'], zero['brand']) AS quality_rating,
        s['introducedDate'] AS introduced_date, s['lastReviewedDate'] AS last_reviewed_date,
        coalesce(b['sunsetPlanned'], zero['lifecycle'] <> 0) AS sunset_planned,
        raw['segments'] ->> '$[*]' AS segments,
        json_array_length(raw['supportedMarkets'])::INTEGER AS market_count,
        coalesce(b['supportsMadeToMeasure'], zero['fitCapabilities'] <> 0) AS supports_made_to_measure,
        coalesce(b['supportsAlterations'], zero['fitCapabilities'] <> 0) AS supports_alterations,
        coalesce(i['averageAlterationTimeDays'], zero['operationalAttributes']) AS average_alteration_time_days,
        coalesce(i['storeCount'], zero['operationalAttributes']) AS store_count,
        coalesce(d['onlineOnlySkuPercentage'], zero['operationalAttributes']) AS online_only_sku_percentage,
        coalesce(b['madeToOrderEnabled'], zero['operationalAttributes'] <> 0) AS made_to_order_enabled,
        coalesce(i['retryCount'], zero['processingContext']) AS retry_count,
        coalesce(b['isReplay'], zero['processingContext'] <> 0) AS is_replay,
        CASE WHEN NOT is_bound THEN 400 WHEN event_type IS NULL THEN 500 ELSE 200 END AS status_code,
        regexp_replace(strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '(\.000000|000)$', '')
            || 'Z' AS timestamp_text
    FROM request_objects LEFT JOIN bound_objects USING (text) LEFT JOIN bound_maps USING (object_id)
);
