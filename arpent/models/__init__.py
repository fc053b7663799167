"""Statistical market models: home valuation, price forecasting and commune segmentation."""
