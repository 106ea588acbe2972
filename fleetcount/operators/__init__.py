"""DataFrame -> DataFrame operators over readings, messages, frames and detections."""
