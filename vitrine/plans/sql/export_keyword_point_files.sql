SELECT keyword, vector AS point FROM usable_images
