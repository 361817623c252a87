"""Warehouse analytics: loyalty, interests, promotions, fulfilment and the site acquisition."""
