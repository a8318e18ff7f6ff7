"""Shared SQL building blocks that state what the jobs compute.

These common table expressions restate, in plain SQL over the four raw
tables (articles, customers, purchases, recommend_requests), the id mapping,
the clean purchase table, the date split with its outlier filter and the
popularity list, for the default settings.  The per-query SQL in the plan
modules starts from them; the test suite runs that SQL in DuckDB and compares
it with the Spark result.
"""

BASE_CTES = """
mapping AS (
  SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS customer_idx
  FROM (SELECT DISTINCT customer_id FROM customers)
),
clean AS (
  SELECT CAST(p.t_dat AS DATE) AS t_dat, m.customer_idx, p.article_id, p.price, p.sales_channel_id
  FROM purchases p LEFT JOIN mapping m ON p.customer_id = m.customer_id
),
labelled AS (
  SELECT *, CASE WHEN t_dat <= DATE '2020-08-11' THEN 'train'
                 WHEN t_dat <= DATE '2020-09-01' THEN 'valid'
                 WHEN t_dat <= DATE '2020-09-22' THEN 'test' END AS split
  FROM clean
),
outliers AS (
  SELECT customer_idx FROM labelled
  WHERE split = 'train' AND customer_idx IS NOT NULL
  GROUP BY customer_idx HAVING count(*) > 500
),
train AS (
  SELECT t_dat, customer_idx, article_id, price, sales_channel_id FROM labelled
  WHERE split = 'train' AND customer_idx IS NOT NULL
    AND customer_idx NOT IN (SELECT customer_idx FROM outliers)
),
valid AS (
  SELECT t_dat, customer_idx, article_id, price, sales_channel_id FROM labelled WHERE split = 'valid'
),
test AS (
  SELECT t_dat, customer_idx, article_id, price, sales_channel_id FROM labelled WHERE split = 'test'
),
popularity AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY n_buyers DESC, article_id) AS INTEGER) AS rank, article_id, n_buyers
    FROM (SELECT article_id, count(DISTINCT customer_idx) AS n_buyers FROM train GROUP BY article_id)
  ) WHERE rank <= 100
),
clean_customers AS (
  SELECT m.customer_idx,
         coalesce(c.FN = 1.0, false) AS FN,
         coalesce(c.Active = 1.0, false) AS Active,
         c.club_member_status, c.fashion_news_frequency,
         CAST(trunc(c.age) AS TINYINT) AS age, c.postal_code
  FROM customers c LEFT JOIN mapping m ON c.customer_id = m.customer_id
)
"""


def with_base(select: str) -> str:
    """A full statement: the shared expressions followed by ``select``."""
    return f"WITH {BASE_CTES.strip()}\n{select.strip()}"
