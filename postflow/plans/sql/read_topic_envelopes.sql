SELECT * FROM messages WHERE topic = 'reddit'
