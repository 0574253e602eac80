WITH totals (result_name, row_count, total) AS (
    SELECT 'rfm_scores', count(*), sum(monetary::DECIMAL(38, 2)) FROM $rfm_scores
    UNION ALL
    SELECT 'rfm_summary', count(*), sum(total_revenue::DECIMAL(38, 2)) FROM $rfm_summary
    UNION ALL
    SELECT 'category_revenue', count(*), sum(total_revenue::DECIMAL(38, 2)) FROM $category_revenue
    UNION ALL
    SELECT 'top_products', count(*), sum(total_revenue::DECIMAL(38, 2)) FROM $top_products
    UNION ALL
    SELECT 'cohort_retention', count(*), sum(active::DECIMAL(38, 2)) FROM $cohort_retention
    UNION ALL
    SELECT 'cohort_matrix', count(*), sum(m1::DECIMAL(38, 2)) FROM $cohort_matrix
    UNION ALL
    SELECT 'churn_risk', count(*), sum(total_spent::DECIMAL(38, 2)) FROM $churn_risk
    UNION ALL
    SELECT 'churn_summary', count(*), sum(total_spent::DECIMAL(38, 2)) FROM $churn_summary
)
SELECT result_name, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM totals
