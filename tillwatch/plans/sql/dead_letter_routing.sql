SELECT data, subscription_name, message_id, publish_time, attributes, reject_reason
FROM $parsed(bronze_transactions)
WHERE reject_reason IS NOT NULL
