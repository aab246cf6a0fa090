"""Jobs that profile, validate and deliver the staged readings."""
