"""Models trained on listings: sale probability, price estimation, category suggestion and segmentation."""
