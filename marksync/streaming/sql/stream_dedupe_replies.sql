-- The clean replies table: one row per reply id, every column as received.
SELECT DISTINCT ON (reply_id) * FROM registrar_replies
