-- uses: judged_messages
SELECT partition_id, msg_offset, text AS event, reason, arrived_at AS failed_at
FROM judged_messages
WHERE NOT passed
