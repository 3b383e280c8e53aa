"""JSON processing for landed responses, raw movie payloads and raw genre lists."""
