"""Models trained on past events and campaigns to choose the audience, timing and content of outreach."""
