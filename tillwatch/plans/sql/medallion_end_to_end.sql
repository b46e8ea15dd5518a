WITH bronze AS (SELECT * FROM $decoded(topic_messages)),
silver AS (SELECT * FROM $first_valid(bronze))
SELECT * FROM $fraud_metrics(silver)
