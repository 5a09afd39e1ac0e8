SELECT ns, status, count(*) AS document_count, sum(coalesce(business_priority, 0))::BIGINT AS priority_sum
FROM replica LEFT JOIN fields ON text = body
GROUP BY 1, 2
