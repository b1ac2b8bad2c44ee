"""Predicting next month's popularity: model inputs, time-ordered folds, classifiers, grid search and forecasts."""
