"""Hospital performance analytics: scorecards, quality tiers and predicted star ratings."""
