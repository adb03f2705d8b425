"""Models trained on the logs: prediction, recommendation, segmentation and scoring."""
