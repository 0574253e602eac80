SELECT customer_id, t.total_spent::DOUBLE AS total_spent, row_number() OVER ranking AS spend_rank,
       100 * row_number() OVER ranking / count(*) OVER () AS customer_pct,
       (sum(t.total_spent) OVER ranking)::DOUBLE AS cumulative_spent,
       100 * sum(t.total_spent) OVER ranking / nullif(sum(t.total_spent) OVER (), 0) AS revenue_pct
FROM $customer_totals t
WINDOW ranking AS (ORDER BY t.total_spent DESC, customer_id)
