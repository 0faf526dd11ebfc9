-- How text converts to each column type, and how a JSON list is spelt in a column.
CREATE MACRO as_text(value) AS nullif(value, '');
CREATE MACRO as_int(value) AS TRY_CAST(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS INTEGER);
CREATE MACRO as_bigint(value) AS TRY_CAST(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS BIGINT);
CREATE MACRO as_float(value) AS TRY_CAST(as_double(value) AS FLOAT);
CREATE MACRO as_double(value) AS
    TRY_CAST(regexp_extract(value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE);
CREATE MACRO as_boolean(value) AS
    CASE WHEN lower(trim(value, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(trim(value, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END;
CREATE MACRO as_timestamp(value) AS
    TRY_CAST(regexp_extract(value,
        '^ *(\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?)(Z|[+-]\d\d(:?\d\d)?)? *$', 1
    ) AS TIMESTAMP);
CREATE MACRO elements(value) AS
    list_filter(json_extract(value, '$[*]'), lambda e: json_type(e) != 'NULL');
CREATE MACRO as_ascii_json(value) AS
    array_to_string(list_transform(regexp_extract_all(as_json(value), '(?s).'), lambda c:
        CASE WHEN unicode(c) < 127 THEN c
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END
    ), '');
CREATE MACRO as_json(value) AS
    CASE WHEN json_type(value) = 'ARRAY'
         THEN '[' || coalesce(array_to_string(json_extract(value, '$[*]')::VARCHAR[], ', '), '')
                  || ']'
         ELSE 'null' END;
