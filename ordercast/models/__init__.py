"""Purchase classifiers, purchase-day models and the forecast that chains them."""
