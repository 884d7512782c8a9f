-- with: labelled_facts
SELECT
    grouping(sales_channel, payment_method, cabin_class, gender)::INT AS summed_over,
    sales_channel, payment_method, cabin_class, gender,
    count(*) AS tickets,
    round(sum(exact_usd), 2)::DOUBLE AS revenue_usd,
    sum(bags_total)::BIGINT AS bags
FROM labelled_facts
GROUP BY CUBE (sales_channel, payment_method, cabin_class, gender)
HAVING count(*) > 0
