-- Customers with c_name hashed and c_acctbal blanked.
SELECT c_custkey, sha256(c_name) AS c_name, c_nationkey,
       CASE WHEN c_acctbal IS NOT NULL THEN '' END AS c_acctbal, c_mktsegment
FROM customer
