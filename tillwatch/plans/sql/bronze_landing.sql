SELECT data, 'landing-main' AS subscription_name, message_id, publish_time,
    CAST(to_json(attributes) AS VARCHAR) AS attributes
FROM $decoded(topic_messages)
