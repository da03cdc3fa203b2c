"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant computes one query's result directly from the landing-zone
tables, registered as views under their own names. The SQL is written
independently of the Spark plans — plain joins, window functions and list
functions — so comparing the two checks the plans. CSV records are parsed with
the same field rule: split at commas outside double quotes, unquote, '' is NULL.
"""

# Content lines of the selected files, parsed into field lists, with each
# file's header (its first content line). {files} is a WHERE condition on f.
_CSV_RECORDS = """
WITH sel AS (SELECT * FROM feed_files f WHERE {files}),
lines AS (
  SELECT l.file_id, l.line_no, l.line, s.path, s.modified_at
  FROM feed_lines l JOIN sel s USING (file_id)
  WHERE l.line <> '' AND NOT starts_with(l.line, '#')
),
parsed AS (
  SELECT *, list_transform(
           regexp_extract_all(',' || line, ',((?:"[^"]*(?:"|$)|[^,"])*)', 1),
           lambda x: nullif(CASE WHEN regexp_full_match(x, '".*"')
                            THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')
         ) AS fields
  FROM lines
),
hdr AS (
  SELECT file_id, min(line_no) AS header_line_no, arg_min(fields, line_no) AS header
  FROM parsed GROUP BY file_id
),
recs AS (
  SELECT p.*, h.header FROM parsed p JOIN hdr h USING (file_id)
  WHERE p.line_no > h.header_line_no
)
"""

_ORDER_FILES = "starts_with(f.path, 'landing/orders/') AND ends_with(f.path, '.csv')"
_CUSTOMER_FILES = "starts_with(f.path, 'landing/customers/') AND ends_with(f.path, '.csv')"
_ALL_CSV_FILES = "starts_with(f.path, 'landing/') AND ends_with(f.path, '.csv')"


def _by_name(name: str) -> str:
    return f"fields[list_position(header, '{name}')] AS {name}"


CSV_SCAN_SQL = _CSV_RECORDS.format(files=_ORDER_FILES) + f"""
SELECT file_id, line_no, {_by_name('order_id')}, {_by_name('customer_unique_id')},
       {_by_name('order_total')}, {_by_name('order_date')}, {_by_name('order_status')}
FROM recs
"""

MULTI_FILE_UNION_SQL = _CSV_RECORDS.format(files=_CUSTOMER_FILES) + "SELECT file_id, line_no, " + ", ".join(
    _by_name(n) for n in ["customer_unique_id", "customer_zip_code_prefix", "address", "customer_city",
                          "customer_country", "customer_id", "first_name", "last_name",
                          "customer_state"]) + " FROM recs"

CSV_SCAN_RAGGED_SQL = _CSV_RECORDS.format(files=_ALL_CSV_FILES) + """
SELECT file_id, line_no, CAST(len(fields) AS INTEGER) AS n_fields, CAST(len(header) AS INTEGER) AS n_header
FROM recs WHERE len(fields) <> len(header)
"""

HEADER_LAYOUTS_SQL = _CSV_RECORDS.format(files=_ALL_CSV_FILES) + """
, per_file AS (
  SELECT h.file_id, array_to_string(list_transform(h.header, lambda x: coalesce(x, '')), ',') AS header,
         CAST(len(h.header) AS INTEGER) AS n_columns,
         (SELECT count(*) FROM recs r WHERE r.file_id = h.file_id) AS n_records
  FROM hdr h
)
SELECT header, n_columns, count(*) AS n_files, CAST(sum(n_records) AS BIGINT) AS n_records
FROM per_file GROUP BY header, n_columns
"""

GUEST_CHECKOUT_SHARE_SQL = _CSV_RECORDS.format(files=_ORDER_FILES) + """
SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_records,
       count(*) FILTER (WHERE fields[list_position(header, 'customer_unique_id')]
                              = '00000000000000000000000000000000') AS n_guest,
       n_guest / n_records AS guest_share
FROM recs GROUP BY 1
"""

KEY_VARIANTS_SQL = _CSV_RECORDS.format(files=_CUSTOMER_FILES) + """
, vals AS (
  SELECT fields[list_position(header, 'customer_unique_id')] AS v FROM recs
  UNION ALL SELECT customer_uid FROM customer_store
)
SELECT lower(trim(v, ' ')) AS canonical_uid, count(DISTINCT v) AS n_spellings, count(*) AS n_rows
FROM vals WHERE v IS NOT NULL GROUP BY 1 HAVING count(DISTINCT v) >= 2
"""

# Customer records projected to the target through the customers_csv mapping.
_CUSTOMER_PROJECTED_TEMPLATE = """
, mapping AS (
  SELECT src, arg_max(dst, entry_no) AS dst FROM field_mappings WHERE feed = 'customers_csv' GROUP BY src
),
renamed AS (
  SELECT h.file_id, list(coalesce(m.dst, u.name) ORDER BY u.pos) AS dst_header
  FROM hdr h, unnest(h.header) WITH ORDINALITY AS u(name, pos)
  LEFT JOIN mapping m ON m.src = u.name
  GROUP BY h.file_id
),
proj AS (
  SELECT r.file_id, r.line_no, r.modified_at,
         r.fields[list_position(d.dst_header, 'customer_id')] AS customer_id,
         r.fields[list_position(d.dst_header, 'customer_uid')] AS customer_uid,
         r.fields[list_position(d.dst_header, 'fname')] AS fname,
         r.fields[list_position(d.dst_header, 'lname')] AS lname,
         r.fields[list_position(d.dst_header, 'address')] AS address,
         r.fields[list_position(d.dst_header, 'zipcode_prefix')] AS zipcode_prefix,
         r.fields[list_position(d.dst_header, 'city')] AS city,
         r.fields[list_position(d.dst_header, 'country')] AS country
  FROM recs r JOIN renamed d USING (file_id)
)
"""
_CUSTOMER_PROJECTED = _CSV_RECORDS.format(files=_CUSTOMER_FILES) + _CUSTOMER_PROJECTED_TEMPLATE

OUTPUT_PROJECTION_SQL = _CUSTOMER_PROJECTED + """
SELECT file_id, line_no, customer_id, customer_uid, fname, lname, address, zipcode_prefix, city, country
FROM proj
"""

DEDUP_BY_KEY_SQL = _CUSTOMER_PROJECTED + """
SELECT customer_uid, zipcode_prefix, customer_id, fname, lname, address, city, country, file_id, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY customer_uid, zipcode_prefix
                                   ORDER BY modified_at DESC, file_id DESC, line_no DESC) AS rn
      FROM proj WHERE customer_uid IS NOT NULL AND zipcode_prefix IS NOT NULL)
WHERE rn = 1
"""

VALIDATE_KEYS_SQL = _CUSTOMER_PROJECTED + """
SELECT file_id, line_no,
       concat_ws(',', CASE WHEN customer_uid IS NULL THEN 'customer_uid' END,
                      CASE WHEN zipcode_prefix IS NULL THEN 'zipcode_prefix' END) AS null_keys
FROM proj WHERE customer_uid IS NULL OR zipcode_prefix IS NULL
"""

INCREMENTAL_INGEST_SQL = """
WITH cand AS (
  SELECT * FROM feed_files
  WHERE starts_with(path, 'landing/') AND size_bytes > 0
    AND (ends_with(path, '.csv') OR ends_with(path, '.xml') OR ends_with(path, '.xlsx'))
),
led AS (
  SELECT path, size_bytes, modified_at, count(*) FILTER (WHERE status = 'loaded') AS n_loaded
  FROM load_ledger GROUP BY ALL
)
SELECT c.file_id, c.path, CASE WHEN l.path IS NULL THEN 'new' ELSE 'retry' END AS reason
FROM cand c LEFT JOIN led l
  ON l.path = c.path AND l.size_bytes = c.size_bytes AND l.modified_at = c.modified_at
WHERE coalesce(l.n_loaded, 0) = 0
"""

LATE_FILE_REPORT_SQL = """
WITH pend AS (""" + INCREMENTAL_INGEST_SQL.replace("SELECT c.file_id, c.path,", "SELECT c.file_id, c.path, c.modified_at, c.arrived_at,") + """),
wm AS (
  SELECT regexp_extract(path, '^landing/([^/]+)/', 1) AS feed, max(modified_at) AS watermark
  FROM load_ledger WHERE status = 'loaded' GROUP BY 1
)
SELECT p.file_id, p.path, p.modified_at, p.arrived_at,
       (epoch_us(w.watermark) - epoch_us(p.modified_at)) / 86400000000.0 AS days_behind
FROM pend p JOIN wm w ON w.feed = regexp_extract(p.path, '^landing/([^/]+)/', 1)
WHERE p.modified_at < w.watermark
"""

LEDGER_CONFLICTS_SQL = """
SELECT path, size_bytes, modified_at,
       count(*) FILTER (WHERE status = 'loaded') AS n_loaded,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM load_ledger GROUP BY path, size_bytes, modified_at
HAVING count(*) >= 2 OR count(*) FILTER (WHERE status = 'loaded') = 0
"""

FEED_VOLUME_BY_DAY_SQL = """
SELECT nullif(regexp_extract(path, '^landing/([^/]+)/', 1), '') AS feed,
       lower(regexp_extract(path, '\\.([^./]*)$', 1)) AS extension,
       CAST(coalesce(arrived_at, modified_at) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_files, sum(size_bytes) AS n_bytes, count(*) FILTER (WHERE size_bytes = 0) AS n_empty
FROM feed_files GROUP BY 1, 2, 3
"""

MULTI_ZIP_CUSTOMERS_SQL = """
SELECT customer_uid, count(*) AS n_zips, list_sort(list(zipcode_prefix)) AS zips
FROM customer_store GROUP BY customer_uid HAVING count(*) >= 2
"""

ORPHAN_ORDERS_SQL = """
SELECT o.order_id, o.customer_uid, o.order_date FROM order_store o
WHERE o.customer_uid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_store c WHERE c.customer_uid = o.customer_uid)
"""

TABLE_SCAN_SQL = """
SELECT customer_id, customer_uid, fname, lname, address, zipcode_prefix, city, country FROM customer_store
"""

PREVIEW_SQL = """
SELECT customer_uid, zipcode_prefix, customer_id, fname, lname, address, city, country
FROM customer_store ORDER BY customer_uid, zipcode_prefix LIMIT 10
"""

REDELIVERY_DIFF_SQL = """
WITH v AS (
  SELECT path, file_id, lag(file_id) OVER (PARTITION BY path ORDER BY modified_at, file_id) AS old_file_id
  FROM feed_files
),
pairs AS (SELECT path, old_file_id, file_id AS new_file_id FROM v WHERE old_file_id IS NOT NULL),
content AS (
  SELECT file_id, line_no, line FROM feed_lines WHERE line <> '' AND NOT starts_with(line, '#')
),
hdr AS (SELECT file_id, min(line_no) AS h FROM content GROUP BY file_id),
data AS (
  SELECT c.file_id, c.line, count(*) AS n FROM content c JOIN hdr USING (file_id)
  WHERE c.line_no > hdr.h GROUP BY ALL
),
old AS (SELECT p.old_file_id, p.new_file_id, d.line, d.n FROM pairs p JOIN data d ON d.file_id = p.old_file_id),
new AS (SELECT p.old_file_id, p.new_file_id, d.line, d.n FROM pairs p JOIN data d ON d.file_id = p.new_file_id),
cmp AS (
  SELECT coalesce(o.old_file_id, w.old_file_id) AS old_file_id,
         coalesce(o.new_file_id, w.new_file_id) AS new_file_id,
         coalesce(o.n, 0) AS n_old, coalesce(w.n, 0) AS n_new
  FROM old o FULL JOIN new w
    ON o.old_file_id = w.old_file_id AND o.new_file_id = w.new_file_id AND o.line = w.line
),
agg AS (
  SELECT old_file_id, new_file_id, sum(greatest(n_old - n_new, 0)) AS n_removed,
         sum(greatest(n_new - n_old, 0)) AS n_added, sum(least(n_old, n_new)) AS n_kept
  FROM cmp GROUP BY ALL
)
SELECT p.path, p.old_file_id, p.new_file_id,
       CAST(coalesce(a.n_removed, 0) AS BIGINT) AS n_removed,
       CAST(coalesce(a.n_added, 0) AS BIGINT) AS n_added,
       CAST(coalesce(a.n_kept, 0) AS BIGINT) AS n_kept
FROM pairs p LEFT JOIN agg a USING (old_file_id, new_file_id)
"""

# Pending customer CSV files: non-empty and not recorded as loaded.
_PENDING_CUSTOMER_FILES = _CUSTOMER_FILES + """ AND f.size_bytes > 0 AND NOT EXISTS (
  SELECT 1 FROM load_ledger g WHERE g.status = 'loaded' AND g.path = f.path
    AND g.size_bytes = f.size_bytes AND g.modified_at = f.modified_at)"""

_CUSTOMER_VALUE = """CASE {col} WHEN 'customer_id' THEN p.customer_id WHEN 'customer_uid' THEN p.customer_uid
  WHEN 'fname' THEN p.fname WHEN 'lname' THEN p.lname WHEN 'address' THEN p.address
  WHEN 'zipcode_prefix' THEN p.zipcode_prefix WHEN 'city' THEN p.city WHEN 'country' THEN p.country END"""

CUSTOMER_CSV_LOAD_SQL = _CSV_RECORDS.format(files=_PENDING_CUSTOMER_FILES) + _CUSTOMER_PROJECTED_TEMPLATE + """
, tcols AS (SELECT column_name, key_pos FROM column_specs WHERE target = 'customer'),
flags AS (
  SELECT d.file_id,
         (EXISTS (SELECT 1 FROM unnest(d.dst_header) AS u(name)
                  WHERE u.name IS NULL OR u.name NOT IN (SELECT column_name FROM tcols))
          OR EXISTS (SELECT 1 FROM tcols t
                     WHERE t.key_pos IS NOT NULL AND NOT list_contains(d.dst_header, t.column_name))) AS refused,
         list_contains(d.dst_header, 'customer_id') AS s_customer_id,
         list_contains(d.dst_header, 'fname') AS s_fname, list_contains(d.dst_header, 'lname') AS s_lname,
         list_contains(d.dst_header, 'address') AS s_address, list_contains(d.dst_header, 'city') AS s_city,
         list_contains(d.dst_header, 'country') AS s_country
  FROM renamed d
),
checks AS (
  SELECT p.file_id, p.line_no, r.kind, r.arg, """ + _CUSTOMER_VALUE.format(col="r.column_name") + """ AS v
  FROM proj p, check_rules r WHERE r.target = 'customer'
),
failing AS (
  SELECT DISTINCT file_id, line_no FROM checks
  WHERE CASE kind WHEN 'required' THEN v IS NULL
                  WHEN 'pattern' THEN v IS NOT NULL AND NOT regexp_full_match(v, arg)
                  WHEN 'max_length' THEN v IS NOT NULL AND length(v) > CAST(arg AS INTEGER)
                  WHEN 'min' THEN v IS NOT NULL AND TRY_CAST(trim(v) AS DECIMAL(38, 10)) < CAST(arg AS DECIMAL(38, 10))
                  WHEN 'allowed' THEN v IS NOT NULL AND NOT list_contains(string_split(arg, '|'), v) END
),
accepted AS (
  SELECT p.*, g.* EXCLUDE (file_id) FROM proj p JOIN flags g USING (file_id)
  WHERE NOT g.refused AND p.customer_uid IS NOT NULL AND p.zipcode_prefix IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM failing x WHERE x.file_id = p.file_id AND x.line_no = p.line_no)
),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_uid, zipcode_prefix
                                              ORDER BY modified_at DESC, file_id DESC, line_no DESC) AS rn
                 FROM accepted) WHERE rn = 1
)
SELECT coalesce(w.customer_uid, s.customer_uid) AS customer_uid,
       coalesce(w.zipcode_prefix, s.zipcode_prefix) AS zipcode_prefix,
       CASE WHEN w.s_customer_id THEN w.customer_id ELSE s.customer_id END AS customer_id,
       CASE WHEN w.s_fname THEN w.fname ELSE s.fname END AS fname,
       CASE WHEN w.s_lname THEN w.lname ELSE s.lname END AS lname,
       CASE WHEN w.s_address THEN w.address ELSE s.address END AS address,
       CASE WHEN w.s_city THEN w.city ELSE s.city END AS city,
       CASE WHEN w.s_country THEN w.country ELSE s.country END AS country
FROM customer_store s FULL JOIN win w
  ON s.customer_uid = w.customer_uid AND s.zipcode_prefix = w.zipcode_prefix
"""

_PENDING_ORDER_FILES = _ORDER_FILES + """ AND f.size_bytes > 0 AND NOT EXISTS (
  SELECT 1 FROM load_ledger g WHERE g.status = 'loaded' AND g.path = f.path
    AND g.size_bytes = f.size_bytes AND g.modified_at = f.modified_at)"""

# Order records renamed through orders_csv, typed where the text fits, checked
# by type and by the orders rules on the typed values, last row per order wins.
_ORDER_LOAD = """
, mapping AS (
  SELECT src, arg_max(dst, entry_no) AS dst FROM field_mappings WHERE feed = 'orders_csv' GROUP BY src
),
renamed AS (
  SELECT h.file_id, list(coalesce(m.dst, u.name) ORDER BY u.pos) AS dst_header
  FROM hdr h, unnest(h.header) WITH ORDINALITY AS u(name, pos)
  LEFT JOIN mapping m ON m.src = u.name
  GROUP BY h.file_id
),
tcols AS (SELECT column_name, key_pos FROM column_specs WHERE target = 'orders'),
flags AS (
  SELECT d.file_id,
         (EXISTS (SELECT 1 FROM unnest(d.dst_header) AS u(name)
                  WHERE u.name IS NULL OR u.name NOT IN (SELECT column_name FROM tcols))
          OR EXISTS (SELECT 1 FROM tcols t
                     WHERE t.key_pos IS NOT NULL AND NOT list_contains(d.dst_header, t.column_name))) AS refused
  FROM renamed d
),
raw AS (
  SELECT r.file_id, r.line_no, r.modified_at,
         r.fields[list_position(d.dst_header, 'order_id')] AS order_id,
         r.fields[list_position(d.dst_header, 'customer_uid')] AS customer_uid,
         r.fields[list_position(d.dst_header, 'total')] AS total,
         r.fields[list_position(d.dst_header, 'order_date')] AS order_date,
         r.fields[list_position(d.dst_header, 'status')] AS status
  FROM recs r JOIN renamed d USING (file_id)
),
fit AS (
  SELECT *,
    order_id IS NULL OR (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+')
                         AND TRY_CAST(trim(order_id, ' ') AS BIGINT) IS NOT NULL) AS ok_id,
    total IS NULL OR regexp_full_match(trim(total, ' '), '-?[0-9]{1,10}([.][0-9]{1,2})?') AS ok_total,
    order_date IS NULL OR (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND TRY_CAST(order_date AS DATE) IS NOT NULL) AS ok_date
  FROM raw
),
typed AS (
  SELECT file_id, line_no, modified_at, ok_id, ok_total, ok_date,
         CASE WHEN ok_id THEN TRY_CAST(trim(order_id, ' ') AS BIGINT) END AS order_id,
         customer_uid,
         CASE WHEN ok_total THEN TRY_CAST(trim(total, ' ') AS DECIMAL(12, 2)) END AS total,
         CASE WHEN ok_date THEN TRY_CAST(order_date AS DATE) END AS order_date,
         status
  FROM fit
),
checks AS (
  SELECT t.file_id, t.line_no, r.kind, r.arg,
         CASE r.column_name WHEN 'order_id' THEN CAST(t.order_id AS VARCHAR)
           WHEN 'customer_uid' THEN t.customer_uid WHEN 'total' THEN CAST(t.total AS VARCHAR)
           WHEN 'order_date' THEN CAST(t.order_date AS VARCHAR) WHEN 'status' THEN t.status END AS v
  FROM typed t, check_rules r WHERE r.target = 'orders'
),
failing AS (
  SELECT DISTINCT file_id, line_no FROM checks
  WHERE CASE kind WHEN 'required' THEN v IS NULL
                  WHEN 'pattern' THEN v IS NOT NULL AND NOT regexp_full_match(v, arg)
                  WHEN 'max_length' THEN v IS NOT NULL AND length(v) > CAST(arg AS INTEGER)
                  WHEN 'min' THEN v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38, 10)) < CAST(arg AS DECIMAL(38, 10))
                  WHEN 'allowed' THEN v IS NOT NULL AND NOT list_contains(string_split(arg, '|'), v) END
),
accepted AS (
  SELECT t.* FROM typed t JOIN flags g USING (file_id)
  WHERE NOT g.refused AND t.ok_id AND t.ok_total AND t.ok_date AND t.order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM failing x WHERE x.file_id = t.file_id AND x.line_no = t.line_no)
),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                              ORDER BY modified_at DESC, file_id DESC, line_no DESC) AS rn
                 FROM accepted) WHERE rn = 1
)
SELECT coalesce(w.order_id, s.order_id) AS order_id,
       CASE WHEN w.order_id IS NOT NULL THEN w.customer_uid ELSE s.customer_uid END AS customer_uid,
       CASE WHEN w.order_id IS NOT NULL THEN w.total ELSE s.total END AS total,
       CASE WHEN w.order_id IS NOT NULL THEN w.order_date ELSE s.order_date END AS order_date,
       CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE s.status END AS status
FROM order_store s FULL JOIN win w ON s.order_id = w.order_id
"""

ORDER_CSV_LOAD_SQL = _CSV_RECORDS.format(files=_PENDING_ORDER_FILES) + _ORDER_LOAD
ORDER_UPSERT_SQL = _CSV_RECORDS.format(files=_ORDER_FILES) + _ORDER_LOAD

HISTORY_ARCHIVE_SQL = """
WITH archived AS (
  SELECT file_id, regexp_extract(path, '^landing/([^/]+)/', 1) AS feed, CAST(modified_at AS DATE) AS day
  FROM feed_files SEMI JOIN (SELECT * FROM load_ledger WHERE status = 'loaded') l USING (path, size_bytes, modified_at))
SELECT feed, day, file_id, 'line' AS kind, CAST(line_no AS VARCHAR) AS position, CAST(NULL AS VARCHAR) AS value_type, line AS content
FROM archived JOIN feed_lines USING (file_id)
UNION ALL
SELECT feed, day, file_id, 'record', CAST(record_no AS VARCHAR), NULL, xml FROM archived JOIN xml_records USING (file_id)
UNION ALL
SELECT feed, day, file_id, 'cell', sheet || '!' || cell_ref, value_type, value FROM archived JOIN sheet_cells USING (file_id)
"""
