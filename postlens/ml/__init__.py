"""Topic modeling, sarcasm detection, random forests and inference with custom neural networks."""
