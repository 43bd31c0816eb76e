SELECT
    vocabulary_id,
    row_number() OVER (ORDER BY count(*) DESC, vocabulary_id)::INTEGER AS place,
    count(*) AS concepts,
    count(*) FILTER (standard_concept = 'S') AS standard_concepts,
    sum(concepts) OVER ()::BIGINT AS all_concepts,
    sum(standard_concepts) OVER ()::BIGINT AS all_standard
FROM concept
GROUP BY vocabulary_id
QUALIFY place <= 15
