-- question_routing: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT conv_id, turn,
  CASE WHEN text IS NULL THEN 'help'
       WHEN regexp_matches(lower(text), 'hello|hi|hey|مرحبا|اهلا|أهلا|سلام') THEN 'greeting'
       WHEN regexp_matches(lower(text), 'revenue|sales|إيراد|مبيعات|ايراد') THEN 'revenue'
       WHEN regexp_matches(lower(text), 'category|categories|product|كاتيجوري|منتج') THEN 'category'
       WHEN regexp_matches(lower(text), 'state|region|geo|ولاية|منطقة') THEN 'state'
       WHEN regexp_matches(lower(text), 'review|rating|satisfaction|تقييم') THEN 'review'
       WHEN regexp_matches(lower(text), 'delivery|shipping|توصيل|شحن') THEN 'delivery'
       WHEN regexp_matches(lower(text), 'payment|pay|دفع') THEN 'payment'
       ELSE 'help' END AS topic
FROM conversations WHERE role = 'user'
