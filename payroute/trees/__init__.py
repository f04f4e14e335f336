"""Decision-tree success models: distributed training, calibration, scoring and inspection."""
