-- uses: judged_messages
SELECT partition_id, msg_offset, gate, reason FROM judged_messages
