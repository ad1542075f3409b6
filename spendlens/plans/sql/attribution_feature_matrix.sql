SELECT * FROM touch_features
