-- Topic, partition and offset of every event-topic record.
SELECT topic, "partition", "offset" FROM event_messages
WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
