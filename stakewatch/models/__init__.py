"""Machine learning and statistical models for members: breach forecasting, peer segmentation and anomaly scoring."""
