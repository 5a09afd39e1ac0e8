SELECT subscription_name, message_id, publish_time, byte_count FROM owed
