SELECT "partition", "offset", "timestamp", decode(value) AS payload FROM install_messages
