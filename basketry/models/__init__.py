"""Prediction, recommendation and segmentation models trained on the snapshot."""
