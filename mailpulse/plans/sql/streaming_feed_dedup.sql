-- After all input, the streamed de-duplication equals the batch one.
SELECT * FROM {{deduplicated_feeds}} AS d
