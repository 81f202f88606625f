-- All pairs of stores, and of suppliers, compared by the three-character pieces of their names.
WITH named AS (
  SELECT 'store' AS kind, store_key AS key, store_name AS stored FROM dim_store
  UNION ALL SELECT 'supplier', supplier_key, supplier_name FROM dim_supplier),
cleaned AS (SELECT *, trim(regexp_replace(lower(stored), ' +', ' ', 'g'), ' ') AS name FROM named),
names AS (
  SELECT *, list_distinct(list_transform(range(1, greatest(length(name) - 2, 1) + 1), lambda i: substring(name, i, 3))) AS pieces
  FROM cleaned WHERE name <> ''),
pairs AS (
  SELECT a.kind, a.key AS key_a, b.key AS key_b, a.stored AS name_a, b.stored AS name_b,
    len(list_intersect(a.pieces, b.pieces)) AS common, len(a.pieces) + len(b.pieces) AS total
  FROM names a JOIN names b ON a.kind = b.kind AND a.key < b.key)
SELECT kind, key_a, key_b, name_a, name_b, common / (total - common) AS similarity FROM pairs WHERE common * 10 >= (total - common) * 7
