"""Jobs that build, export, correct and expire counts."""
