-- uses: decoded_messages
SELECT seq, msg_key, msg_value, coalesce(fault, 'too_long') AS reason
FROM decoded_messages
WHERE fault IS NOT NULL OR too_long
