"""Models trained on the event history: predictions, segments and recommendations."""
