-- Records of the event topics: the prefix, a literal dot, at least one more character.
SELECT * FROM event_messages WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
