-- Every message, decoded and judged.
WITH raw_trips AS ${decoded_messages}
FROM ${judged_trips}
