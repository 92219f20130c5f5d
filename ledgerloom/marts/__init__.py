"""The ten stored marts: user summaries, token concentration, retention, funnel and quality."""
