"""Machine learning models of user behaviour: churn, trade adoption and segmentation."""
