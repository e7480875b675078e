"""Models trained on fleet data. A fitted model is a plain table, so it is saved and loaded like any other."""
