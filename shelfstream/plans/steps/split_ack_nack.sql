SELECT message_id, if(is_deliverable, 'ack', 'nack') AS outcome FROM message_rows
